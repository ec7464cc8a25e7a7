"""Entry point for ``python -m topicloom train ...`` and ``python -m topicloom predict ...``."""

from topicloom.cli.topics import main

if __name__ == "__main__":
    main()
