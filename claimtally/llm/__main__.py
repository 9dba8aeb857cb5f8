"""Entry point for ``python -m claimtally.llm``."""

from claimtally.llm.cli import main

if __name__ == "__main__":
    main()
