"""Entry point for ``python -m trawlhouse`` and for ``spark-submit``."""

from trawlhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
