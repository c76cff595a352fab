import sys

from morrowatt.cli import main

sys.exit(main())
