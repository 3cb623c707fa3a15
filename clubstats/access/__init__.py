"""Role-based access control: the role policy, data masking and extracts.

These jobs produce extracts. They are not a security boundary: storage permissions must prevent each
role from accessing the source tables and other roles' directories.
"""
