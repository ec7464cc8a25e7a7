"""spark-submit entry point for topic model training and prediction."""

from topicloom.cli.topics import main

if __name__ == "__main__":
    main()
