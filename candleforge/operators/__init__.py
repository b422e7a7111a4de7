"""DataFrame -> DataFrame operators: silver, gold marts, scans, analyses, serving, quality, signals."""
