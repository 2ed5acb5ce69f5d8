"""Entry point for ``python -m claimloom``, also usable as the application file for ``spark-submit``."""

from claimloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
