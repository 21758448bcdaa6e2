"""Entry point for ``python -m sparkmine``."""

from sparkmine.cli import main

main()
