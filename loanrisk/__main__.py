"""Entry point for ``python -m loanrisk`` and ``spark-submit``."""

from loanrisk.cli import main

if __name__ == "__main__":
    main()
