SELECT * FROM enrollments WHERE enrolled_on >= DATE '2023-12-20' AND enrolled_on < DATE '2024-03-01'
