from railtide import cli, llm
from railtide.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs], package=llm)
