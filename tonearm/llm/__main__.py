from tonearm import llm
from tonearm.cli import main

if __name__ == "__main__":
    main(package=llm)
