"""Command-line entry point: ``python -m passerby --help``."""

from passerby.cli import main

if __name__ == "__main__":
    main()
