"""Run the CLI with ``python -m compsmith`` or ``spark-submit``."""

from compsmith.cli import main

if __name__ == "__main__":
    main()
