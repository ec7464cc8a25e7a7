"""spark-submit entry point for running a predefined job or report."""

from topicloom.cli.query import main

if __name__ == "__main__":
    main()
