import sys

from cofollow.cli import main

sys.exit(main())
