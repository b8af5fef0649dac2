"""DataFrame operators: attribution, the campaign mart and reports."""
