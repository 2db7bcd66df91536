"""Entry point for ``python -m streetflux`` and ``spark-submit``."""

from streetflux.cli import main

if __name__ == "__main__":
    main()
