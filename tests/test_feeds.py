from ledgerline.operators import employees
from ledgerline.sources.files import csv_records

# Every name, address and e-mail below is made up for the tests.


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string")


CAFE_HEADER = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"


def test_employee_lines(spark):
    body = ("emp_id,name,department,job_title,salary,location,hire_date,performance_rating,years_exp\n"
            "1,A,Eng,Dev,100000,X,2020-01-01,4.5,3\n\n   \n"
            "emp_id,name,department,job_title,salary,location,hire_date,performance_rating,years_exp\n"
            "7,B,Eng,Dev,90000,X,2020-01-01,4.5,3,extra\n"
            "E8,C,Ops,Dev,80000,X,2020-01-01,4.5,3\n"
            "9,D,Ops,Dev, 70000 ,X,2020-01-01,3,2\n")
    lines = employees.employee_lines(_files(spark, [("employees/e.txt", body)]))
    got = sorted((r.line_no, r.valid) for r in lines.collect())
    assert got == [(2, True), (6, False), (7, False), (8, True)]
    avg = {r.department: r.avg_salary for r in employees.avg_salary_by_department(lines).collect()}
    assert avg == {"Eng": 100000.0, "Ops": 70000.0}
    names = {r.name: r.line_count for r in employees.name_counts(lines).collect()}
    assert names == {"A": 1, "B": 1, "C": 1, "D": 1}


def test_spread_csv_records_match(spark):
    body = CAFE_HEADER + "\n" + "\n".join(f"T{i},Tea,{i % 4},1.5,,Cash,x,2023-01-0{1 + i % 9}" for i in range(40)) + "\n"
    files = _files(spark, [("cafe/big.csv", body)])
    one = csv_records(files).select("line_no", "raw")
    spread = csv_records(files, spread=4).select("line_no", "raw")
    assert one.count() == 40 and one.exceptAll(spread).count() == 0 and spread.exceptAll(one).count() == 0
