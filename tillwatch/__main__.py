import sys

from tillwatch.cli import main

sys.exit(main())
