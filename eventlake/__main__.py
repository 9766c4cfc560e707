import sys

from eventlake.cli import main

sys.exit(main())
