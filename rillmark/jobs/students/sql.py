"""DuckDB reference queries for the student jobs, using the same input tables."""

NAMED_SCORES = """
SELECT CASE WHEN students.student_id IS NULL THEN '' ELSE student_name END AS student_name, subject, score
FROM student_scores LEFT JOIN students ON students.student_id = student_scores.student_id
"""

NAMES_AND_AGES = "SELECT student_name, age FROM students"

PUBLISHED_STUDENTS = """
SELECT '{' || concat_ws(',', '"age":' || age, '"id":' || student_id, '"name":' || to_json(student_name)) || '}'
       AS message
FROM students
"""
