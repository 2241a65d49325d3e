import sys

from docklake.cli import main

sys.exit(main())
