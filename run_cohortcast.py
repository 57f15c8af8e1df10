"""Start a whole job with spark-submit or python; `python -m cohortcast` does the same."""

from cohortcast.__main__ import main

if __name__ == "__main__":
    main()
