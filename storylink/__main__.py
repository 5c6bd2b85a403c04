"""Entry point for ``python -m storylink`` and spark-submit."""

from storylink.cli import main

if __name__ == "__main__":
    main()
