"""Landed feed tables and the parsing of feed documents."""
