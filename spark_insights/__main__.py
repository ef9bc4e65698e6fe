"""``python -m spark_insights``: the command-line runner of :mod:`spark_insights.cli`."""

import sys

from spark_insights.cli import main

sys.exit(main())
