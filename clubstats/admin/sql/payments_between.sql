SELECT * FROM payments WHERE paid_on >= DATE '2024-01-15' AND paid_on < DATE '2024-04-10'
