"""CLI entry points: ``topics`` trains and predicts, ``file_topics`` trains on whole files, ``query`` runs a report."""
