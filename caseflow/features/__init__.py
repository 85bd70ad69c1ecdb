"""Feature engineering for case attributes: kind inference, label vocabularies, encodings and feature matrices."""
