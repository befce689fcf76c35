import sys

from deedflow.cli import main

sys.exit(main())
