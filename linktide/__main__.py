import sys

from linktide.cli import main

if __name__ == "__main__":
    sys.exit(main())
