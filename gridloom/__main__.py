"""Entry point for ``python -m gridloom``."""

from gridloom.cli import main

if __name__ == "__main__":
    main()
