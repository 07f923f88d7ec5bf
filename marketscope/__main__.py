"""Entry point for ``python -m marketscope`` and for ``spark-submit``."""

from marketscope.cli import main

if __name__ == "__main__":
    main()
