"""Entry point for ``python -m fleetroll`` and ``spark-submit``."""

from fleetroll.cli import main

if __name__ == "__main__":
    main()
