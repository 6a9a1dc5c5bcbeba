"""CLI entry point. Run with `python -m entrylens`, or pass this file to spark-submit."""

from entrylens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
