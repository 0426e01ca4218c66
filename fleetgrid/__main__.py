"""Entry point for ``python -m fleetgrid`` and for ``spark-submit``."""

from fleetgrid.cli import main

if __name__ == "__main__":
    main()
