from wardlens.cli import main
from wardlens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
