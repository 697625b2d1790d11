import sys

from labourscope.cli import main

sys.exit(main())
