import sys

from stationlake.cli import main

sys.exit(main())
