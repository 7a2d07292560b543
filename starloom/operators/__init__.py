"""Reusable DataFrame operators: numbering, revisions, checks, cube members,
graph components and path hierarchies."""
