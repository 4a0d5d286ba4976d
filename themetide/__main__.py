import sys

from themetide.cli import main

sys.exit(main())
