"""Privacy jobs: right-to-be-forgotten erasure and de-identified data releases."""
