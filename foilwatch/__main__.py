import sys

from foilwatch.cli import main

sys.exit(main())
