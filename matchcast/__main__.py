"""Entry point for `python -m matchcast` and for spark-submit."""

from matchcast.cli import main

if __name__ == "__main__":
    main()
