from riskloom.cli import collect_jobs, main
from riskloom.llm import jobs

main(offered=collect_jobs([jobs]))
