"""Data sources: landed text files and workbooks, feed tables and operational systems."""
