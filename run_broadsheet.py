"""Entry point for ``spark-submit``; takes the same arguments as ``python -m broadsheet``."""

from broadsheet.cli import main

if __name__ == "__main__":
    main()
