"""spark-submit entry point for topic modeling on whole text files."""

from topicloom.cli.file_topics import main

if __name__ == "__main__":
    main()
