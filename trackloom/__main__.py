"""``python -m trackloom SETTINGS_FILE`` runs the conversion service."""

import sys

from trackloom.streaming.service import main

if __name__ == "__main__":
    sys.exit(main())
