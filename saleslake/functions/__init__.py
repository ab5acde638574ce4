"""Column functions shared by the jobs: parsing, normalisation and UTC calendar math."""
