"""Run a tollgate job from the command line; see ``tollgate.cli``."""

from tollgate.cli import main

main()
