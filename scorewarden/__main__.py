"""Entry point for ``python -m scorewarden`` and ``spark-submit``."""

from scorewarden.cli import main

if __name__ == "__main__":
    main()
