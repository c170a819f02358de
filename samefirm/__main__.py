"""Entry point for `python -m samefirm` and for `spark-submit`."""

from samefirm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
