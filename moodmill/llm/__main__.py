"""Entry point for ``python -m moodmill.llm`` and ``spark-submit``."""

from moodmill.llm.cli import main

if __name__ == "__main__":
    main()
