"""Entry point for `python -m ratebook` and for `spark-submit`."""

from ratebook.cli import main

if __name__ == "__main__":
    main()
