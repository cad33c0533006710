import sys

from lodgestar.cli import main

sys.exit(main())
