"""``python -m rankmart``: see ``rankmart.cli``."""

from rankmart.cli import main

main()
