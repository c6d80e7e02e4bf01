"""Entry point for ``python -m cargolake``."""

import sys

from cargolake.cli import main

sys.exit(main())
