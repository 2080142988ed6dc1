"""Run as ``python -m tallyhouse``, or pass this file to spark-submit."""

import sys

from tallyhouse.cli.main import main

sys.exit(main())
