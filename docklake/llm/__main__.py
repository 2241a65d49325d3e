import sys

from docklake.llm.cli import main

sys.exit(main())
