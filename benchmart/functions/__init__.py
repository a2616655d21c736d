"""Column builders: text cleaning, number parsing, classifiers, labels and statistics."""
