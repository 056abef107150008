"""Test that histograms for nodes shared across trees accumulate losslessly in narrow integers."""

import numpy as np
import pytest

from railtide.model import binning, histograms
from railtide.model.binning import BinnedBlock, unpack
from tests.test_common_nodes import (
    BINS,
    ROW_INDICES,
    ROWS,
    WITH_RUNS,
    make_packed_block,
)


@pytest.mark.parametrize(
    "rows", [ROW_INDICES[: 1 << 14], ROW_INDICES[::37], ROW_INDICES[-1:]], ids=len
)
@pytest.mark.parametrize(
    ("label", "width"), [(2**15 - 1, 4), (1 - 2**15, 4), (2**27 - 1, 8)]
)
def test_extreme_labels_and_bootstrap_weights_do_not_overflow(
    rows, label, width, monkeypatch
):
    observed_widths = set()
    original_stacked = binning.HistogramAggregator.stacked

    def spy_stacked(self, values):
        observed_widths.add(values.itemsize)
        return original_stacked(self, values)

    monkeypatch.setattr(binning.HistogramAggregator, "stacked", spy_stacked)
    packed_block, bin_layout = make_packed_block(WITH_RUNS, np.full(ROWS, label))
    # With seed 0, this key gets the maximum Poisson bootstrap weight.
    block = BinnedBlock(*unpack(packed_block))._replace(
        keys=np.full(ROWS, 2**32 - 1, np.uint32)
    )
    sums = np.zeros((11, len(bin_layout.position)), complex)
    node_group = histograms._SharedNodeGroup(
        frozenset(), np.arange(11), np.zeros(11, np.uint64)
    )
    histograms._accumulate_shared_histograms(sums, block, rows, node_group)
    bin_counts = np.concatenate(
        [np.bincount(feature_bins[rows], None, BINS) for feature_bins in WITH_RUNS]
    )
    expected = bin_counts * int(histograms._POISSON_LOOKUP[-1]) * complex(1, label)
    assert sums[:, :-1].tolist() == [expected.tolist()] * 11
    assert observed_widths == {width}
