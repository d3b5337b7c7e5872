from samecar.cli import main

main()
