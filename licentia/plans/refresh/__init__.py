"""The daily job: build the five datasets, validate them and publish them."""
