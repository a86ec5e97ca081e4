"""Operators for preparing language-model training text: tokens, chats, languages, duplicates, leaks, secrets, shards."""
