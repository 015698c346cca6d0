"""Entry point for ``python -m planlabel``."""

from planlabel.cli import main

if __name__ == "__main__":
    main()
