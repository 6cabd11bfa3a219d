"""Preparing text for language-model training: filtering, de-duplication,
extraction and tokenisation of documents and web pages at corpus scale."""
