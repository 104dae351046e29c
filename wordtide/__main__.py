"""CLI entry point. Run ``python -m wordtide`` or pass this file to ``spark-submit``."""

from wordtide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
