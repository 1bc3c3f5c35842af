"""Text-corpus operators for preparing training data, each a ``DataFrame -> DataFrame`` step.

``jobs`` holds the named jobs of ``(spark, root)`` over the document, page and
conversation tables; the other modules hold one operator each.
"""
